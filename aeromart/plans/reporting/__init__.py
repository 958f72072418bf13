"""The reporting model, its measures and the reports built on them."""
