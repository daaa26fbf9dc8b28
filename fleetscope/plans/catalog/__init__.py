"""Jobs that resolve deployment requests against the recipe catalog and complete add-on setup."""
