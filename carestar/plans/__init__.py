"""Warehouse loads, reports and checks expressed as DataFrame plans."""
