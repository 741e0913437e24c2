"""Column-level functions: everything here returns a ``Column`` or adds columns."""
