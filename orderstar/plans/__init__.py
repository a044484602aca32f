"""Warehouse plans: staging, the star schema, KPIs, dashboards and analyses."""
