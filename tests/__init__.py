"""Tests for fleetscope."""
