"""Jobs that process sales orders, delivered order files and the vendor list."""
