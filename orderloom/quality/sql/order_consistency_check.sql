SELECT order_id, problem
FROM (
    UNPIVOT (
        SELECT order_id,
               purchased_at IS NULL AS no_purchase_time,
               order_approved_at < purchased_at AS approved_before_purchase,
               handed_over_at < order_approved_at AS handover_before_approval,
               delivered_at < handed_over_at AS delivered_before_handover,
               delivered_at < purchased_at AS delivered_before_purchase,
               order_status = 'delivered' AND delivered_at IS NULL AS delivered_without_time,
               order_status = 'canceled' AND delivered_at IS NOT NULL AS canceled_but_delivered,
               NOT EXISTS (FROM items c WHERE c.order_id = o.order_id) AS no_items,
               NOT EXISTS (FROM payments c WHERE c.order_id = o.order_id) AS no_payments
        FROM orders o
    ) ON COLUMNS(* EXCLUDE order_id) INTO NAME problem VALUE applies
)
WHERE applies
