"""Exploratory analysis of member demographics, payments, listening activity and churn."""
