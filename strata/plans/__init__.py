"""Layer plans: silver and gold transformations, KPIs, reports and pipelines."""
