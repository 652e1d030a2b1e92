"""Fuel inventory and pricing: stock levels, losses, pump prices and competitor prices."""
