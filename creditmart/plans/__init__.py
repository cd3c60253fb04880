"""Query plans over the stored source tables: each takes a session and the folder that
holds ``raw_loans``, ``loan_status_feed`` and ``state_regions``, and returns a DataFrame."""
