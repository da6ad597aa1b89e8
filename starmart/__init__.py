"""starmart: a marketplace warehouse and its reports, written as Spark jobs.

Raw marketplace exports (customers, sellers, products, category translations, orders, order
lines and payments) are cleaned into a star schema of four dimensions and two facts, and the
reports, data-quality checks, models and streaming jobs read that schema. Every step is a
DataFrame plan, so the same code runs on a laptop session or a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
