"""Predictive models that help staff prepare a planning run."""
