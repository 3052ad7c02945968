"""Where data comes from and goes to: landed tables, JSON payloads, and stored layers."""
