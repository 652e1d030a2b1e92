"""Multi-step jobs run by a scheduler: exports, refreshes and table maintenance."""
