"""Clinical note abstraction and audit trail analysis."""
