"""Table definitions and storage logic for the bronze, silver and gold layers."""
