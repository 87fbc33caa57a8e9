"""Writers: job output tables, the ERP booking CSV and report bundles."""
