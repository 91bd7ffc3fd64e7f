"""Writers that export reports as JSON or XML, and readers for the exported files."""
