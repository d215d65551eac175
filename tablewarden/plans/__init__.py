"""Change plans: DataFrames of SQL statements that bring the warehouse to the desired state.

Building a plan applies no changes, so it also serves as a dry run.
"""
