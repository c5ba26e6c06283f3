"""Data sources for settings and business data: data directories, text files, catalogs and JDBC."""
