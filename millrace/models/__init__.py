"""Lightweight models of sensor behaviour, fitted on all readings using Spark aggregations."""
