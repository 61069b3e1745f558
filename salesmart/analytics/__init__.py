"""Analytical queries on the star schema: trends, customers, products and sellers."""
