"""Jobs that explain and predict failures by combining status, commands, logs, metrics and topology."""
