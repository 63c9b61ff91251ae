"""Logical plans shared by reports: the sales views and their measures."""
