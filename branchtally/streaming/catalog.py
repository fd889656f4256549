"""Registry of streaming jobs, keyed by name."""

from branchtally.streaming.claims import LandClaims
from branchtally.streaming.loans import LoanStatusHistory, MergeLoans, ReplicationLag
from branchtally.streaming.repayments import (
    FailedPaymentRecovery,
    HourlyRepayments,
    LandRepayments,
    RepaymentFacts,
)

STREAM_JOBS = {
    job.name: job
    for job in (
        LandRepayments,
        RepaymentFacts,
        HourlyRepayments,
        FailedPaymentRecovery,
        MergeLoans,
        LoanStatusHistory,
        ReplicationLag,
        LandClaims,
    )
}
