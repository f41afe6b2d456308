"""Index construction from a security panel.

Windows run over either one security's rows or a series aggregated to one row per date, so both are
bounded by the number of dates. A date's cross-section is never shuffled into a single task.
"""
