"""Road-checkpoint analytics on Spark: cloned-plate alerts, traffic flow, plate state and companions."""
