"""Tables for dashboards and analysts, derived from silver and gold."""
