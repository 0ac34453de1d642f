"""Report datasets for dashboards, company pages and listings."""
