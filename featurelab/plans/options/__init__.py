"""Put option pipelines: vendor deliveries, quote history, price requests and premium models."""
