"""Steps of the measure and the jobs around it, as DataFrame functions."""
