"""Catalog operators: pure ``DataFrame -> DataFrame`` transformations.

Modules by kind of work: ``cleaning`` (raw records to catalog), ``selection`` (filters and
year bounds), ``facets`` (menu values), ``summaries`` and ``rankings`` (selection statistics),
``comparison`` (selection versus catalog), ``explorer`` (listing, search, sort), ``breakdowns``
(series for every filter value), ``saved_selections`` (all saved selections at once) and
``sketches`` (approximate distinct counts).
"""
