"""Jobs that evaluate the scorer against human ratings or train models on the archive."""
