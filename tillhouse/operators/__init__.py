"""Generic DataFrame operators. They contain no retail logic and take their columns as arguments."""
