"""Jobs on bundles and overlays, which define each deployment's desired topology."""
