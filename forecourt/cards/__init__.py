"""Fuel-card misuse detection: behavioural features, risk alerts, cloned cards and shared cards."""
