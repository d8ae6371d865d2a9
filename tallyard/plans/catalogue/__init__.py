"""Product catalogue jobs: sales, market basket analysis, promotions, duplicate listings and search."""
