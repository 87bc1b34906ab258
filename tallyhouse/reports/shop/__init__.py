"""Shop marts, reports and audits, implemented as DataFrame transformations."""
