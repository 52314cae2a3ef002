"""DataFrame-to-DataFrame operators of the logbook.

- ``cleaning``: typing and validating raw tabs.
- ``ids``: dense ids in sheet order.
- ``linking``: load numbering, trip keys, linking children, orphans, violations.
- ``profitability``: per-load profit and the lane and month reports.
- ``expenses``: spending and fuel price reports.
- ``comparison``: representative trips, extremes and findings.
- ``quality``: reports on how the sheets are kept.
- ``approx``: sketch-based spreads and distinct counts.
"""
