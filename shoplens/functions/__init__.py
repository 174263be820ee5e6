"""Column expressions shared by the operators: JSON bodies, change images, text, time."""
