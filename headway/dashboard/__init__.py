"""Dashboard data layer: chart requests, row-level security, ad-hoc SQL and the standard charts."""
