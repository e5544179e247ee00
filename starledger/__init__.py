"""Sales analytics on a star schema, written as Spark DataFrame jobs.

The package turns raw sales sheets, master lists and a budgeting sheet into a
cleaned star schema (sales fact, product, location, customer, salesperson and
date dimensions, annual and seasonal budget, budget facts) and computes the
measures a sales team reports on: revenue and margin, rankings, Pareto shares,
period comparisons, moving averages, per-capita figures, budget tracking and
data-quality checks.

Layout:

* ``sources``    reading the raw tables, workbook cell grids and CSV export.
* ``functions``  column expressions: date parts, labels, bands, safe ratios.
* ``operators``  DataFrame-to-DataFrame building blocks (cleaning, model,
                 aggregates, rankings, windows, budget, quality).
* ``plans``      complete jobs, each a function of ``(spark, folder)``.
* ``streaming``  Structured Streaming jobs over arriving sales rows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
