"""Models built on the scored panel: seller segmentation and health driver analysis."""
