"""Migration from the star schema to the lake: key mapping, parity checks and cutover readiness."""
