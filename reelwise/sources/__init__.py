"""Input readers, intermediate table storage and output publishing."""
