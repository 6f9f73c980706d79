"""Predictive models for prioritizing outreach. Each model is trained on one period and evaluated on a later one."""
