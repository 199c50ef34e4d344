"""DataFrame-to-DataFrame operators of the intake, validation, repair and Gold build."""
