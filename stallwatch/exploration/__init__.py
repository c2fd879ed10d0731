"""Exploratory analysis: a simpler alternative health score and profiles of its inputs.

Metrics are weighted by order line and review, whereas the main score is weighted by order. A second
review doubles an order's sales here, so these figures are not suitable for accounting.
"""
