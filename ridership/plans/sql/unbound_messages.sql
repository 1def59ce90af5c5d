SELECT msg_id, exchange, routing_key, published_at FROM mq_messages m WHERE NOT EXISTS (SELECT 1 FROM queue_bindings b WHERE m.exchange = b.exchange AND m.routing_key = b.binding_key)
