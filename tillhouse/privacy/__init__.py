"""Data masking rules by column, table and user role, and masked copies of the data."""
