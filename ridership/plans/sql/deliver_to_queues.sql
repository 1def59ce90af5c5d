SELECT DISTINCT b.queue, m.msg_id, m.routing_key, m.body FROM mq_messages m JOIN queue_bindings b ON m.exchange = b.exchange AND m.routing_key = b.binding_key
