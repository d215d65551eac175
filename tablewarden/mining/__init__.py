"""Access mining: sketches, identity similarity, role proposals, outliers and sensitive columns."""
