"""Jobs that build a labelled image dataset from video frames."""
