"""Table plans: the request table, the mart tables, the audit table and whole loads."""
