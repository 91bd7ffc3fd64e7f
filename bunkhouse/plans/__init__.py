"""DataFrame transformations for loads, reports and audits."""
