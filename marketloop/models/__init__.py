"""Predictive models for orders, reviews, opportunities and work texts."""
