"""Parent and child links between tickets."""
