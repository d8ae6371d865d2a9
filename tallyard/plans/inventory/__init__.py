"""Inventory jobs that process the depots' stock ledger."""
