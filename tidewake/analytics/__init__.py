"""Reports, audits, estimates and models over the change logs and the silver tables."""
