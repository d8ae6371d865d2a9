"""Jobs that process carrier tracking scans."""
