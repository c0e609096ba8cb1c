"""DataFrame-to-DataFrame operators of the detection, flow, companion, plate and quality jobs."""
