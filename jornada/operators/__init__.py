"""Generic DataFrame operators: temporal, enrichment, history, graph and quality.

They know nothing about energy communities; the products in ``plans`` pass
them the domain constants.
"""
