"""Models for failure probability and risk, settlement delay, load, segmentation and outliers."""
