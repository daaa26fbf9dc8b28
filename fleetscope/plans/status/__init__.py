"""Jobs on status documents and command results: current state, health and status history."""
