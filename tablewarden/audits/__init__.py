"""Read-only audit reports on rules, stored state, masks and history."""
