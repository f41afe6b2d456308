"""Main text extraction from web pages using wrapper induction.

``dom`` parses a page and ``shapes`` aligns two pages by simple tree matching. ``outlines`` reduces
a page to the features used for comparison, ``induction`` learns templates from all outlines, and
``articles`` applies the templates to a single page. ``extraction`` runs these steps as a pipeline.
"""
