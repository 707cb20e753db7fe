"""Analyses of sensor readings: temperature by depth, dissolved oxygen and blooms, and sensor health."""
