"""Security and company data: the panel, input validation, links, collateral and updates."""
