"""Extract fund, company and trade records from saved pages."""
