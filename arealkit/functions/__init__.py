"""Column helpers: strict null arithmetic, geography codes and bin names."""
